-- Lines of the file with the greatest path, each once.
SELECT DISTINCT * FROM invoice_lines
WHERE src_file = (SELECT MAX(src_file) FROM invoice_lines)
