-- Pages that do not follow the previous page by one within a shop and day.
SELECT page_id, feed, sale_date, page, previous_page FROM (
  SELECT page_id, feed, sale_date, page,
         lag(page) OVER (PARTITION BY feed, sale_date ORDER BY page, fetched_at, page_id) AS previous_page
  FROM sales_pages
) WHERE previous_page IS NOT NULL AND page <> previous_page + 1
