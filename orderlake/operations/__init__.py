"""Back-office jobs on orders, payments and customers: billing, bulk updates, fulfilment and campaigns."""
