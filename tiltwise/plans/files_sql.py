"""DuckDB SQL equivalents of the ``files`` jobs that do not decode file contents."""

FILE_CATALOG_SQL = """
WITH named AS (
    SELECT file_name, file_name[:-5] AS recording_name, string_split(recording_name, '.') AS fields
    FROM recording_files WHERE suffix(file_name, '.mat'))
SELECT file_name, recording_name, fields[1]::INT AS activity, fields[3]::INT AS repetition,
       fields[4]::INT AS subject, if(activity = 2, 'yes', 'no') AS fall,
       if(subject <= 18, 'train', 'test') AS split,
       row_number() OVER (ORDER BY file_name) AS position
FROM named
WHERE fields[1] SIMILAR TO '[0-9]{1,9}' AND fields[3] SIMILAR TO '[0-9]{1,9}'
  AND fields[4] SIMILAR TO '[0-9]{1,9}'
"""
