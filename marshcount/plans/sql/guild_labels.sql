-- uses: export, keyed, list_lengths, clean, taxonomy

SELECT x.src_order, x.common_name, x.taxon_order, g.metric FROM (SELECT c.src_order, c.common_name, t.taxon_order FROM clean c LEFT JOIN taxonomy t ON c.common_name = t.common_name) x
JOIN (VALUES ('total', NULL), ('shorebirds', 'Charadriiformes'), ('ducks', 'Anseriformes'),
             ('rallids', 'Gruiformes'), ('rallids', 'Podicipediformes'),
             ('large waterbirds', 'Phoenicopteriformes'), ('large waterbirds', 'Ciconiiformes'),
             ('large waterbirds', 'Suliformes'), ('large waterbirds', 'Pelecaniformes')) g(metric, ord)
  ON g.ord IS NULL OR g.ord = x.taxon_order
