-- Names grouped by a key that ignores case, blanks and Unicode composition.
SELECT lower(regexp_replace(trim(nfc_normalize(ProductName)), ' +', ' ', 'g')) AS name_key,
       count(DISTINCT ProductName) AS variants, count(*) AS products, avg(ListPrice) AS avg_price
FROM products GROUP BY 1
