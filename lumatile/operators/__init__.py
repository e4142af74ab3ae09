"""DataFrame transformations. Each call processes all images in a table at once."""
