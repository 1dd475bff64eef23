"""Reports on revenue, delivery, payments, products, sellers, buyers and geography.

A report's ``data_dir`` is either a stored warehouse or a folder of exports. Reports that need individual
payment, review or geolocation records require the exports and document this. ``only`` filters orders
by state and half-year before the report is computed.
"""
