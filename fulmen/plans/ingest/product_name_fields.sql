WITH
-- include: parsed_names
SELECT product_name, base_name, status, prefix, date_text, counter FROM parsed
