"""DataFrame transformations that make up the reservation service, and their building blocks."""
