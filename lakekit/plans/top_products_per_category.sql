-- Top three names by mean list price within each category.
WITH m AS (
  SELECT Category, ProductName, avg(ListPrice) AS avg_price
  FROM products WHERE Category IS NOT NULL AND ListPrice IS NOT NULL GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY Category ORDER BY avg_price DESC, ProductName ASC) AS rk FROM m)
SELECT Category, CAST(rk AS INTEGER) AS rank_in_category, ProductName, avg_price FROM r WHERE rk <= 3
