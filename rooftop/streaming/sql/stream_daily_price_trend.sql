SELECT
    make_timestamp(epoch_us(scraped_at))::DATE AS scrape_day, city, deal,
    count(*) AS n, avg(price) AS avg_price, avg(area) AS avg_area
FROM clean_feed
GROUP BY scrape_day, city, deal
