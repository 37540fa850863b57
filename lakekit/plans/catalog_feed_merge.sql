-- The catalog with the newest prices of the drop files.
WITH files AS (
  SELECT feed_file, min(arrived_at) AS arrived_at, list(line ORDER BY line_no) AS all_lines,
         string_split(max(CASE WHEN line_no = 1 THEN line END), ',') AS names
  FROM feed_lines GROUP BY feed_file
),
firsts AS (
  SELECT feed_file, names FROM (SELECT *, row_number() OVER (PARTITION BY all_lines ORDER BY arrived_at, feed_file) AS rn FROM files) WHERE rn = 1
),
fields AS (  -- each field with the comma or line start before it; quotes may hold commas and doubled quotes
  SELECT feed_file, arrived_at, line_no, names,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda x: CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM feed_lines JOIN firsts USING (feed_file) WHERE line_no > 1 AND line != ''
),
named AS (
  SELECT feed_file, arrived_at, line_no,
         trim(f[list_position(names, 'ProductID')], ' ') AS id, trim(f[list_position(names, 'ListPrice')], ' ') AS price,
         nullif(f[list_position(names, 'ProductName')], '') AS name, nullif(f[list_position(names, 'Category')], '') AS category
  FROM fields
),
usable AS (
  SELECT feed_file, arrived_at, line_no, CAST(id AS BIGINT) AS id, CAST(price AS DOUBLE) AS price, name, category FROM named
  WHERE regexp_full_match(id, '[+-]?[0-9]+') AND regexp_full_match(price, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
),
newest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, feed_file DESC, line_no DESC) AS rn FROM usable) WHERE rn = 1)
SELECT coalesce(ProductID, id) AS ProductID, CASE WHEN ProductID IS NULL THEN name ELSE ProductName END AS ProductName,
       CASE WHEN ProductID IS NULL THEN n.category ELSE p.Category END AS Category, coalesce(price, ListPrice) AS ListPrice,
       CASE WHEN ProductID IS NULL THEN 'added' WHEN id IS NOT NULL AND price IS DISTINCT FROM ListPrice THEN 'updated' ELSE 'unchanged' END AS change
FROM products p FULL JOIN newest n ON ProductID = id
