-- with: landed_pages, feed_records
SELECT * FROM feed_records
