"""``DataFrame -> DataFrame`` building blocks.

They work unchanged on batch frames and, where the operation allows it, on
streaming frames; none of them collects data to the driver.
"""
