-- uses: export
SELECT * FROM export
