-- uses: counted_statistics
SELECT * EXCLUDE (n) FROM counted_statistics
