-- Holds when all files arrive in one batch. Otherwise the columns that a merge never updates may differ.
SELECT *
FROM fact_sales
