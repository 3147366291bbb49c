"""The same results computed text by text in plain Python, for comparison."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import xxhash
from tokenizers import Tokenizer

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def luhn(digits: str) -> bool:
    total = 0
    for n, d in enumerate(reversed(digits)):
        d = int(d) * (1 + n % 2)
        total += d // 10 + d % 10
    return total % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    def digits(s):
        return re.sub(r"[^0-9]", "", s)

    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15)}
    found = [(kind, *m.span()) for kind, (pattern, valid) in checks.items()
             for m in re.finditer(pattern, text) if valid(m[0])]
    return sorted(found, key=lambda s: (s[1], list(checks).index(s[0])))


def personal_data(text: str | None) -> tuple:
    spans = base_spans(text or "")
    kinds = Counter(s[0] for s in spans)
    return (*(kinds[k] for k in ("email", "ip", "card", "phone")), sha(",".join(f"{k}:{a}:{b}" for k, a, b in spans)))


def benchmark_hits(text: str | None, items: list[tuple]) -> tuple:
    n_words, n_hit, ids = passages(text, items)
    return n_words, n_hit, len(ids), sha(",".join(ids)), n_hit > 0 and 20 * n_hit >= n_words


def passages(text: str | None, items: list[tuple], window: int = 13) -> tuple[int, int, list[str]]:
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))

    own, hit, ids = words(text), set(), set()
    places = defaultdict(list)
    for n, w in enumerate(own):
        places[w].append(n)
    for item, of in items:
        w = words(of)
        k = min(window, len(w))
        for start in range(len(w) - k + 1 if w else 0):
            for at in places[w[start]]:
                if own[at:at + k] == w[start:start + k]:
                    hit.update(range(at, at + k))
                    ids.add(str(item))
    return len(own), len(hit), sorted(ids)


def quality(text: str | None) -> tuple:
    text = text or ""
    words = WORDS.findall(text)
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    windows = defaultdict(list)
    for n in range(len(words) - 2):
        windows[tuple(words[n:n + 3])].append(n)
    repeated = {n + k for at in windows.values() if len(at) > 1 for n in at for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def fingerprint(text: str | None) -> int:
    words = WORDS.findall((text or "").translate(LOWER))
    if not words:
        return 0
    shingles = [" ".join(words[n:n + 3]) for n in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int], most_bits: int = 3) -> dict[int, int]:
    """Smallest id that links lead to, by comparing all distinct fingerprints."""
    first: dict[int, int] = {}
    for doc, p in sorted(prints.items()):
        first.setdefault(p, doc)
    group = {p: p for p in first}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    distinct = list(first)
    for n, a in enumerate(distinct):
        for b in distinct[:n]:
            if (a ^ b).bit_count() <= most_bits:
                group[root(a)] = root(b)
    smallest: dict[int, int] = {}
    for p, doc in first.items():
        smallest[root(p)] = min(doc, smallest.get(root(p), doc))
    return {doc: smallest[root(p)] for doc, p in prints.items()}


def archive(pages: list[tuple]) -> dict[int | None, tuple]:
    payloads = {page: (html or "").encode() for page, html in pages}
    kept: dict[bytes, int] = {}
    for page, payload in payloads.items():
        if page is not None:
            kept[payload] = max(page, kept.get(payload, page))
    return {page: (len(p), hashlib.sha1(p).hexdigest(),
                   *(("revisit", kept[p]) if len(p) >= 1000 and kept.get(p, page) != page else ("response", None)))
            for page, p in payloads.items()}


def conversations(rows: list[tuple]) -> dict[int, tuple]:
    """Turn count, digest of turns, length and digest of assistant texts."""
    by_id = defaultdict(list)
    for conv, turn, role, text in rows:
        by_id[conv].append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for conv, turns in by_id.items():
        turns.sort()
        learned = "".join(t[3] for t in turns if t[2] == "assistant")
        out[conv] = len(turns), sha("".join(f"{t[2]}\n{t[3]}\n" for t in turns)), len(learned), sha(learned)
    return out


def check_packing(texts: dict[int, str | None], pieces: list, window: int = 1024) -> int:
    """Check that the pieces hold each id once and sequences have no gaps; return the padding."""
    encode = tokenizer().encode
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    assert set(by_doc) == set(texts)
    for doc, own in by_doc.items():
        ids = [*encode(texts[doc] or "", add_special_tokens=False).ids, 0]
        at = 0
        for p in sorted(own, key=lambda p: p["start"]):
            assert p["start"] == at and p["length"] > 0 and p["doc_tokens"] == len(ids)
            part = b"".join(i.to_bytes(4, "little") for i in ids[at:at + p["length"]])
            assert zlib.crc32(part) == p["ids_crc32"]
            at += p["length"]
        assert at == len(ids)
    padding = 0
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= window
        padding += window - at
    return padding
