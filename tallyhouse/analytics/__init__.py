"""Analyses of growth, buyers, sellers, products, deliveries and payments."""
