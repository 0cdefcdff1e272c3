-- Products whose native category has an English translation, with the English name.
SELECT p.*, c.product_category_name_english
FROM products p JOIN category_names c USING (product_category_name)
