-- Members failing an age or date check, with the failed checks in a fixed order.
WITH d AS (
  SELECT msno, bd,
         CASE WHEN regexp_full_match(registration_init_time::VARCHAR, '[0-9]{8}')
              THEN try_strptime(registration_init_time::VARCHAR, '%Y%m%d')::DATE END AS reg,
         CASE WHEN regexp_full_match(expiration_date::VARCHAR, '[0-9]{8}')
              THEN try_strptime(expiration_date::VARCHAR, '%Y%m%d')::DATE END AS exp
  FROM members),
i AS (
  SELECT msno, list_filter([
      CASE WHEN bd <= 5 OR bd >= 100 THEN 'age_out_of_range' END,
      CASE WHEN reg IS NULL THEN 'bad_registration_date' END,
      CASE WHEN exp IS NULL THEN 'bad_expiration_date' END,
      CASE WHEN reg IS NOT NULL AND exp IS NOT NULL AND exp < reg THEN 'expires_before_registration' END
    ], lambda x: x IS NOT NULL) AS issues
  FROM d)
SELECT msno, issues FROM i WHERE len(issues) > 0
