"""Analyses of sales, margins, competitors, categories and shopper interest."""
