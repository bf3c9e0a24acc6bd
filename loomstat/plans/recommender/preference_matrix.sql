WITH rated AS (
    FROM interactions WHERE user_id IS NOT NULL AND content_id IS NOT NULL AND NOT isnan(rating)
), items AS (
    SELECT content_id, 'item_' || row_number() OVER (ORDER BY count(DISTINCT user_id) DESC, content_id) AS name
    FROM rated
    WHERE rating >= 3.5
    GROUP BY content_id
), likes AS (
    SELECT DISTINCT user_id, name FROM rated LEFT JOIN items ON rated.content_id = items.content_id AND rating >= 3.5
)
PIVOT likes
ON name IN ('item_1', 'item_2', 'item_3', 'item_4', 'item_5', 'item_6', 'item_7', 'item_8', 'item_9', 'item_10')
USING count(*)
