"""DataFrame operators: filters, normalizers, error routing, travel, invoices, reports."""
