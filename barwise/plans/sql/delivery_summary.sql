-- Per delivery: files, rejected, empty, accepted rows, tickers and arrival span.
WITH t AS (SELECT file_id, line_no, regexp_replace(line, '\r$', '') AS text FROM quote_lines),
h AS (SELECT file_id, string_split(text, ',') AS header FROM t WHERE line_no = 1),
b AS (SELECT t.file_id, t.line_no, string_split(t.text, ',') AS fields, h.header
      FROM t JOIN h USING (file_id) WHERE t.line_no > 1 AND t.text <> ''),
f AS (SELECT file_id, line_no, header, fields,
         coalesce(list_position(header, 'Date'), 0) > 0 AS has_date_column,
         len(fields) > len(header) AS overlong,
         CASE WHEN coalesce(list_position(header, 'Date'), 0) > 0 AND list_position(header, 'Date') <= len(fields) THEN fields[list_position(header, 'Date')] END AS date_text,
         CASE WHEN CASE WHEN coalesce(list_position(header, 'Open'), 0) > 0 AND list_position(header, 'Open') <= len(fields) THEN fields[list_position(header, 'Open')] END IN ('', 'NA', 'null', 'NaN', 'N/A') THEN NULL ELSE (CASE WHEN NOT isnan(try_cast(CASE WHEN coalesce(list_position(header, 'Open'), 0) > 0 AND list_position(header, 'Open') <= len(fields) THEN fields[list_position(header, 'Open')] END AS DOUBLE)) THEN try_cast(CASE WHEN coalesce(list_position(header, 'Open'), 0) > 0 AND list_position(header, 'Open') <= len(fields) THEN fields[list_position(header, 'Open')] END AS DOUBLE) END) END AS open_raw,
         CASE WHEN CASE WHEN coalesce(list_position(header, 'High'), 0) > 0 AND list_position(header, 'High') <= len(fields) THEN fields[list_position(header, 'High')] END IN ('', 'NA', 'null', 'NaN', 'N/A') THEN NULL ELSE (CASE WHEN NOT isnan(try_cast(CASE WHEN coalesce(list_position(header, 'High'), 0) > 0 AND list_position(header, 'High') <= len(fields) THEN fields[list_position(header, 'High')] END AS DOUBLE)) THEN try_cast(CASE WHEN coalesce(list_position(header, 'High'), 0) > 0 AND list_position(header, 'High') <= len(fields) THEN fields[list_position(header, 'High')] END AS DOUBLE) END) END AS high_raw,
         CASE WHEN CASE WHEN coalesce(list_position(header, 'Low'), 0) > 0 AND list_position(header, 'Low') <= len(fields) THEN fields[list_position(header, 'Low')] END IN ('', 'NA', 'null', 'NaN', 'N/A') THEN NULL ELSE (CASE WHEN NOT isnan(try_cast(CASE WHEN coalesce(list_position(header, 'Low'), 0) > 0 AND list_position(header, 'Low') <= len(fields) THEN fields[list_position(header, 'Low')] END AS DOUBLE)) THEN try_cast(CASE WHEN coalesce(list_position(header, 'Low'), 0) > 0 AND list_position(header, 'Low') <= len(fields) THEN fields[list_position(header, 'Low')] END AS DOUBLE) END) END AS low_raw,
         CASE WHEN CASE WHEN coalesce(list_position(header, 'Close'), 0) > 0 AND list_position(header, 'Close') <= len(fields) THEN fields[list_position(header, 'Close')] END IN ('', 'NA', 'null', 'NaN', 'N/A') THEN NULL ELSE (CASE WHEN NOT isnan(try_cast(CASE WHEN coalesce(list_position(header, 'Close'), 0) > 0 AND list_position(header, 'Close') <= len(fields) THEN fields[list_position(header, 'Close')] END AS DOUBLE)) THEN try_cast(CASE WHEN coalesce(list_position(header, 'Close'), 0) > 0 AND list_position(header, 'Close') <= len(fields) THEN fields[list_position(header, 'Close')] END AS DOUBLE) END) END AS close_raw,
         CASE WHEN CASE WHEN coalesce(list_position(header, 'Adj Close'), 0) > 0 AND list_position(header, 'Adj Close') <= len(fields) THEN fields[list_position(header, 'Adj Close')] END IN ('', 'NA', 'null', 'NaN', 'N/A') THEN NULL ELSE (CASE WHEN NOT isnan(try_cast(CASE WHEN coalesce(list_position(header, 'Adj Close'), 0) > 0 AND list_position(header, 'Adj Close') <= len(fields) THEN fields[list_position(header, 'Adj Close')] END AS DOUBLE)) THEN try_cast(CASE WHEN coalesce(list_position(header, 'Adj Close'), 0) > 0 AND list_position(header, 'Adj Close') <= len(fields) THEN fields[list_position(header, 'Adj Close')] END AS DOUBLE) END) END AS adj_close_raw,
         CASE WHEN CASE WHEN coalesce(list_position(header, 'Volume'), 0) > 0 AND list_position(header, 'Volume') <= len(fields) THEN fields[list_position(header, 'Volume')] END IN ('', 'NA', 'null', 'NaN', 'N/A') THEN NULL ELSE (CASE WHEN NOT isnan(try_cast(CASE WHEN coalesce(list_position(header, 'Volume'), 0) > 0 AND list_position(header, 'Volume') <= len(fields) THEN fields[list_position(header, 'Volume')] END AS DOUBLE)) THEN try_cast(CASE WHEN coalesce(list_position(header, 'Volume'), 0) > 0 AND list_position(header, 'Volume') <= len(fields) THEN fields[list_position(header, 'Volume')] END AS DOUBLE) END) END AS volume_raw,
         CASE WHEN CASE WHEN coalesce(list_position(header, 'OpenInt'), 0) > 0 AND list_position(header, 'OpenInt') <= len(fields) THEN fields[list_position(header, 'OpenInt')] END IN ('', 'NA', 'null', 'NaN', 'N/A') THEN NULL ELSE (CASE WHEN NOT isnan(try_cast(CASE WHEN coalesce(list_position(header, 'OpenInt'), 0) > 0 AND list_position(header, 'OpenInt') <= len(fields) THEN fields[list_position(header, 'OpenInt')] END AS DOUBLE)) THEN try_cast(CASE WHEN coalesce(list_position(header, 'OpenInt'), 0) > 0 AND list_position(header, 'OpenInt') <= len(fields) THEN fields[list_position(header, 'OpenInt')] END AS DOUBLE) END) END AS open_int_raw
      FROM b),
p AS (SELECT *,
         CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(date_text, '[0-9]{8}') THEN CAST(try_strptime(date_text, '%Y%m%d') AS DATE) END AS trade_date,
         open_raw AS open, high_raw AS high, low_raw AS low, close_raw AS close, adj_close_raw AS adj_close,
         volume_raw AS volume, CASE WHEN open_int_raw = floor(open_int_raw) THEN CAST(open_int_raw AS BIGINT) END AS open_int
      FROM f),
chk AS (SELECT file_id, count(*) AS n_lines, bool_and(has_date_column) AS has_date, bool_or(overlong) AS overlong_row,
               bool_or(trade_date IS NULL) AS bad_date FROM p GROUP BY file_id),
dup AS (SELECT file_id, max(k) > 1 AS duplicate_date
        FROM (SELECT file_id, trade_date, count(*) AS k FROM p WHERE trade_date IS NOT NULL GROUP BY file_id, trade_date)
        GROUP BY file_id),
v AS (SELECT chk.file_id, chk.n_lines,
             CASE WHEN NOT has_date THEN 'no_date_column' WHEN overlong_row THEN 'overlong_row' WHEN bad_date THEN 'bad_date'
                  WHEN coalesce(dup.duplicate_date, false) THEN 'duplicate_date' END AS reason
      FROM chk LEFT JOIN dup USING (file_id)),
qf AS (SELECT file_id, delivery_id, path, delivered_at,
              regexp_replace(regexp_extract(path, '[^/]*$'), '\.[^.]*$', '') AS ticker FROM quote_files),
accepted AS (SELECT p.file_id, qf.ticker, p.trade_date, p.open, p.high, p.low, p.close, p.adj_close, p.volume, p.open_int, qf.delivered_at
             FROM p JOIN v ON v.file_id = p.file_id AND v.reason IS NULL JOIN qf ON qf.file_id = p.file_id)
SELECT qf.delivery_id, count(*) AS n_files, count(*) FILTER (WHERE v.reason IS NOT NULL) AS n_rejected,
       count(*) FILTER (WHERE coalesce(v.n_lines, 0) = 0) AS n_empty,
       CAST(coalesce(sum(CASE WHEN v.reason IS NULL AND coalesce(v.n_lines, 0) > 0 THEN v.n_lines ELSE 0 END), 0) AS BIGINT) AS n_rows,
       count(DISTINCT CASE WHEN v.reason IS NULL AND coalesce(v.n_lines, 0) > 0 THEN qf.ticker END) AS n_tickers,
       min(qf.delivered_at) AS first_at, max(qf.delivered_at) AS last_at
FROM qf LEFT JOIN v USING (file_id) GROUP BY qf.delivery_id
