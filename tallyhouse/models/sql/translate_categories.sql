SELECT product_id, product_category_name, product_category_name_english,
       CASE WHEN product_category_name IS NULL THEN 'no_category'
            WHEN product_category_name_english IS NULL THEN 'untranslated'
            ELSE 'translated' END AS translation_status
FROM raw_products LEFT JOIN category_translation USING (product_category_name)
