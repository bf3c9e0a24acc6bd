SELECT image_id, is_test, class_label, [((x / 255 - 0.5) / 0.5)::FLOAT FOR x IN pixels] AS inputs
FROM glyph_images
WHERE len(pixels) = 784 AND list_count(pixels) = 784
