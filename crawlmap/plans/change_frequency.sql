-- Frequency labels of extension rows: numbers by days per change, labels unchanged.
SELECT site_id, loc, changefreq AS raw,
       CASE WHEN changefreq IS NULL OR changefreq = '' OR changefreq = '0' THEN 'yearly'
            WHEN regexp_full_match(changefreq, '[+-]?[0-9]+(\.[0-9]+)?') THEN
              CASE WHEN ROUND(CAST(changefreq AS DECIMAL(38, 10)), 4) <= 3.5 THEN 'daily'
                   WHEN ROUND(CAST(changefreq AS DECIMAL(38, 10)), 4) <= 14 THEN 'weekly'
                   WHEN ROUND(CAST(changefreq AS DECIMAL(38, 10)), 4) <= 91 THEN 'monthly'
                   ELSE 'yearly' END
            ELSE changefreq END AS changefreq
FROM extra_links
