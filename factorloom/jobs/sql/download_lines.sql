-- Every non-empty line below a header, with its fields read by that file's header.
WITH split AS (
    SELECT file_id, dataset, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT *, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines
        FROM csv_exports
    )
), parsed AS (
    SELECT file_id, dataset, line_no, line, [
        nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
        FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM split
), named AS (
    SELECT l.file_id, l.dataset, CAST(l.line_no AS INT) AS line_no,
           l.fields[list_position(h.fields, 'Stkcd')] AS code,
           l.fields[list_position(h.fields, 'Accper')] AS period,
           l.fields[list_position(h.fields, 'Annodt')] AS published,
           l.fields[list_position(h.fields, 'Typrep')] AS report_type,
           l.fields[list_position(h.fields, 'B002000000')] AS amount
    FROM parsed l JOIN parsed h ON h.file_id = l.file_id AND h.line_no = 1
    WHERE l.line_no > 1 AND l.line <> ''
)
SELECT *,
       if(regexp_full_match(code, '[0-9]{1,18}'), try_cast(code AS BIGINT), NULL) AS stock_id,
       if(regexp_matches(period, '^\d{4}(-\d\d-|/\d\d/)\d\d( |$)') AND period >= '0001',
          try_cast(period[:10] AS DATE), NULL) AS period_end,
       if(regexp_matches(published, '^\d{4}(-\d\d-|/\d\d/)\d\d( |$)') AND published >= '0001',
          try_cast(published[:10] AS DATE), NULL) AS reported_date,
       if(regexp_full_match(amount, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              AND isfinite(try_cast(amount AS DOUBLE)),
          try_cast(amount AS DOUBLE), NULL) AS net_profit
FROM named
