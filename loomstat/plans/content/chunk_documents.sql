SELECT doc_id, chunk_no, substr(text, 500 * chunk_no + 1, 500) AS chunk
FROM (SELECT doc_id, text, unnest(range((length(text) + 499) // 500)) AS chunk_no FROM documents)
