-- uses: taxonomy
SELECT * FROM taxonomy
