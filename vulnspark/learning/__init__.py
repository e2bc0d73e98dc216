"""Machine learning models that infer ratings, products and topics missing from the store."""
