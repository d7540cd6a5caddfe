SELECT * FROM (VALUES ('Little Cormorant'), ('Asian Openbill'), ('Lesser Whistling-Duck'), ('Little Grebe'), ('Pied Kingfisher'), ('Common Kingfisher'), ('Bronze-winged Jacana'), ('Little Ringed Plover'), ('Cotton Pygmy-Goose'), ('Gray-headed Swamphen'), ('Eurasian Moorhen'), ('Indian Spot-billed Duck'), ('Pheasant-tailed Jacana'), ('Wood Sandpiper'), ('Common Sandpiper'), ('Gadwall'), ('Red-crested Pochard'), ('Northern Pintail'), ('Garganey'), ('Black-headed Ibis')) f(metric)
