-- Per normalised category: rows, priced rows and price statistics.
SELECT lower(trim(Category)) AS category, count(*) AS products, count(ListPrice) AS priced,
       avg(ListPrice) AS avg_price, min(ListPrice) AS min_price, max(ListPrice) AS max_price
FROM products GROUP BY 1
