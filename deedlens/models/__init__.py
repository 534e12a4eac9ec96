"""Price models, fitted from sufficient statistics aggregated in Spark or trained with MLlib."""
