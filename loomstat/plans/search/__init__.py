"""Search over product listings, passages and stored vectors."""
