SELECT list_name, line_no, key
FROM (SELECT DISTINCT list_name, line_no,
             regexp_replace(line, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS key
      FROM key_lists WHERE starts_with(list_name, 'backfill/contents-'))
WHERE key <> ''
