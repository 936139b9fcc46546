"""Analytics on the fact table: revenue, products, customers, returns and baskets."""
