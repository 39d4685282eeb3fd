-- Header columns of each landing with a header line: the line split as CSV after
-- dropping one leading byte order mark, quotes removed and doubled quotes undoubled.
SELECT file_id, file_name, header,
       list_transform(
           regexp_extract_all(regexp_replace(header, '^\x{FEFF}', ''), '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                          THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END
       ) AS fields
FROM obs_files WHERE header IS NOT NULL
