-- DC taxi payload of the rows whose origin time falls in January 2017.
SELECT * EXCLUDE (record_id, ingested_at, source_system) FROM dc_taxi
WHERE try_strptime(origindatetime_tr, ['%m-%d-%Y %H:%M', '%m/%d/%Y %H:%M',
                   '%m-%d-%Y %H:%M:%S', '%m/%d/%Y %H:%M:%S'])
      >= TIMESTAMP '2017-01-01'
  AND try_strptime(origindatetime_tr, ['%m-%d-%Y %H:%M', '%m/%d/%Y %H:%M',
                   '%m-%d-%Y %H:%M:%S', '%m/%d/%Y %H:%M:%S'])
      < TIMESTAMP '2017-02-01'
