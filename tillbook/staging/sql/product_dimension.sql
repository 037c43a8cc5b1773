FROM labeled_product
