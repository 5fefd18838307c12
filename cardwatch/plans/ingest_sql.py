"""DuckDB reference queries for the file validation jobs. SQL cannot cover workbook contents."""

WAITING_FILES = """
SELECT file_path, folder, kind, stamp,
       if(regexp_full_match(stamp, '[0-9]{8}') AND stamp[5:] <> '0000',
          try_strptime(stamp, '%d%m%Y')::DATE, NULL) AS batch_date,
       modified_at
FROM (SELECT file_path, modified_at, string_split(file_path, '/')[1] AS folder,
             string_split(file_path, '/')[-1] AS name, name[-13:-6] AS stamp,
             CASE name[:-14] WHEN 'transactions_' THEN 'transactions'
                             WHEN 'passports_blacklist_' THEN 'blacklist' END AS kind
      FROM landing_files)
WHERE kind IS NOT NULL AND ends_with(name, '.xlsx')
"""

_FILE_COUNTS = """count(*) FILTER (kind = 'transactions') AS transaction_files,
       count(*) FILTER (kind = 'blacklist') AS blacklist_files"""

_COUNT_CHECKS = """WHEN transaction_files = 0 OR blacklist_files = 0 THEN 'missing_file'
            WHEN transaction_files > 1 OR blacklist_files > 1 THEN 'extra_files'"""

FOLDER_STATUS = f"""
SELECT folder, {_FILE_COUNTS},
       CASE {_COUNT_CHECKS}
            WHEN count(DISTINCT regexp_extract_all(stamp, '[0-9]+')) > 1 THEN 'stamps_differ'
            ELSE 'ready' END AS status
FROM (SELECT DISTINCT string_split(file_path, '/')[1] AS folder FROM landing_files)
LEFT JOIN ({WAITING_FILES}) USING (folder)
GROUP BY folder
"""

PAIR_STATUS = f"""
SELECT folder, stamp, batch_date, {_FILE_COUNTS},
       CASE WHEN batch_date IS NULL THEN 'bad_stamp' {_COUNT_CHECKS} ELSE 'ready' END AS status
FROM ({WAITING_FILES})
GROUP BY folder, stamp, batch_date
"""

PENDING_PAIRS = f"""
WITH waiting AS ({WAITING_FILES})
SELECT folder, batch_date, t.file_path AS transactions_path, b.file_path AS blacklist_path,
       (SELECT count(DISTINCT logged_at) FROM load_log l
        WHERE l.folder = p.folder AND l.batch_date = p.batch_date AND l.status = 'failed'
       ) AS failed_attempts,
       (row_number() OVER (PARTITION BY folder ORDER BY batch_date))::INT AS load_order
FROM ({PAIR_STATUS}) p
JOIN (SELECT * FROM waiting WHERE kind = 'transactions') t USING (folder, batch_date)
JOIN (SELECT * FROM waiting WHERE kind = 'blacklist') b USING (folder, batch_date)
ANTI JOIN (SELECT * FROM load_log WHERE status = 'loaded') USING (folder, batch_date)
WHERE p.status = 'ready'
"""

STAGED_FEED = "SELECT * FROM card_feed"
