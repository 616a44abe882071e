"""Cell and place features, and the feature store that publishes them."""
