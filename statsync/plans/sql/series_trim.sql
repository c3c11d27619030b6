-- Every raw series line with its text fields trimmed of Unicode white space; empty text is NULL.
SELECT file_key, published_at, line_no,
       nullif(regexp_replace(series_id, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '') AS series_id,
       nullif(regexp_replace(year, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '') AS year,
       nullif(regexp_replace(period, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '') AS period,
       nullif(regexp_replace(value, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '') AS value,
       nullif(regexp_replace(footnote_codes, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '') AS footnote_codes
FROM series_obs
