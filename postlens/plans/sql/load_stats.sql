-- What one lake load did.
SELECT (SELECT count(*) FROM lake_files WHERE suffix(file_path, '.json')) AS files_processed,
       (SELECT count(*) FROM lake_files WHERE suffix(file_path, '.json')) - (SELECT count(*) FROM lake_json) AS bad_files,
       (SELECT count(*) FROM lake_parsed WHERE reason IS NULL) AS messages_loaded,
       (SELECT count(*) FROM lake_parsed WHERE reason IS NOT NULL) AS rejected
