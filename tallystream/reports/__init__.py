"""Reports on the payment data, implemented as DataFrame transformations."""
