"""Jobs that train models on earlier races and evaluate them on later ones."""
