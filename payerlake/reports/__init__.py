"""The reporting layer: six business views, five load monitoring views, and the metrics built on them."""
