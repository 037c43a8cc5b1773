"""Reports on revenue, order values, categories, customers, cash and baskets."""
