-- Material identifier per product: item, plus '-pack' when a pack is given, first 40 characters.
SELECT company, product_id,
       left(CASE WHEN pack_id IS NOT NULL AND trim(pack_id) <> '' THEN item_id || '-' || pack_id
                 ELSE item_id END, 40) AS material_id
FROM (SELECT DISTINCT * FROM product)
