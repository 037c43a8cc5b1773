SELECT order_id, gross AS gross_revenue FROM sale
