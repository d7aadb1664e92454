"""Domain logic for the two feeds: response decoding, app lists, checkpoint logs and child tables."""
