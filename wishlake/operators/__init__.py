"""Generic DataFrame transformations, independent of the listings schema and the storage layer."""
