"""Small labelled datasets for the default models. All text is synthetic, from a fixed seed."""
