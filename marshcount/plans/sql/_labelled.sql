SELECT x.*, g.metric FROM with_tax x
JOIN (VALUES ('total', NULL), ('shorebirds', 'Charadriiformes'), ('ducks', 'Anseriformes'),
             ('rallids', 'Gruiformes'), ('rallids', 'Podicipediformes'),
             ('large waterbirds', 'Phoenicopteriformes'), ('large waterbirds', 'Ciconiiformes'),
             ('large waterbirds', 'Suliformes'), ('large waterbirds', 'Pelecaniformes')) g(metric, ord)
  ON g.ord IS NULL OR g.ord = x.taxon_order
