-- Ticker of every delivered file: last path segment minus its last extension.
WITH qf AS (SELECT file_id, regexp_replace(regexp_extract(path, '[^/]*$'), '\.[^.]*$', '') AS ticker FROM quote_files)
SELECT file_id, ticker FROM qf
