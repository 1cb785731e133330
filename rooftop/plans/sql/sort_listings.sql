SELECT row_no, (row_no - 1) // 10 AS page_no, * EXCLUDE (row_no)
FROM (SELECT *, row_number() OVER (ORDER BY price, clean) AS row_no FROM clean)
