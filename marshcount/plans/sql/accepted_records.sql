-- uses: export
SELECT src_order, reviewed, approved FROM export WHERE reviewed = 0 OR approved = 1
