"""Report plans: each function takes a ``Marketplace`` (plus parameters) and returns a lazy DataFrame."""
