"""Chess analysis as DataFrame transformations over raw archives and parsed games."""
