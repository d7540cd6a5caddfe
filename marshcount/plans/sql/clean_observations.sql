-- uses: export, keyed, list_lengths, clean
SELECT * FROM clean
