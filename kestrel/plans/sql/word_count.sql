SELECT word, count(*) AS cnt FROM (SELECT unnest(list_filter(regexp_split_to_array(line, '[ ,\t]+'), lambda x: x <> '')) AS word FROM text_lines) GROUP BY word
