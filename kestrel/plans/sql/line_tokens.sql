WITH p AS (SELECT line_no, list_filter(regexp_split_to_array(line, '[ ,\t]+'), lambda x: x <> '') AS w FROM text_lines)
SELECT line_no, CAST(unnest(range(len(w))) AS INTEGER) AS pos, unnest(w) AS word FROM p
