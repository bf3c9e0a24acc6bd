SELECT listing_id, meta_key, arg_max(meta_value, crawl) AS meta_value, max(crawl) AS crawl
FROM (UNPIVOT product_listings ON image_url, seller, ratings, no_of_ratings, discount_price, actual_price
      INTO NAME meta_key VALUE meta_value)
WHERE meta_value <> ''
GROUP BY listing_id, meta_key
