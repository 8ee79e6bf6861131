-- However the files are spread over batches, the findings are those of one nightly run.
SELECT * FROM (${new_findings})
