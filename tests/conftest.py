import os
import tempfile

import pytest

from ledgerline.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=2, app="ledgerline-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-test-ck-"))
    session.conf.set("ledgerline.output.dir", tempfile.mkdtemp(prefix="ledgerline-test-out-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def make_lines(spark, rows, file_name="sales_test.csv"):
    """order_lines rows from (order_id, product, quantity, price, date, address) tuples, in order."""
    data = [(i, file_name, i + 2, *r) for i, r in enumerate(rows)]
    schema = (
        "line_id long, file_name string, line_no int, order_id string, product string, quantity_ordered string, "
        "price_each string, order_date string, purchase_address string"
    )
    return spark.createDataFrame(data, schema)


# An invented two-month batch: a blank line, a repeated header, a triple copy,
# a two-line order and a product with outer spaces.
BATCH_A = [
    ("100", "Cable", "2", "11.95", "02/01/19 08:00", "1 Elm St, Boston, MA 02215"),
    ("101", "Phone", "1", "600", "02/02/19 09:30", "9 Oak St, Austin, TX 73301"),
    (None, None, None, None, None, None),
    ("Order ID", "Product", "Quantity Ordered", "Price Each", "Order Date", "Purchase Address"),
    ("102", "Cable", "1", "11.95", "02/02/19 10:00", "5 Elm St, Boston, MA 02215"),
    ("102", "Cable", "1", "11.95", "02/02/19 10:00", "5 Elm St, Boston, MA 02215"),
    ("102", "Cable", "1", "11.95", "02/02/19 10:00", "5 Elm St, Boston, MA 02215"),
    ("103", "Phone", "1", "600.00", "03/05/19 12:00", "2 Ash St, Dallas, TX 75001"),
    ("103", "Cable", "3", "12.5", "03/05/19 12:00", "2 Ash St, Dallas, TX 75001"),
    ("104", " Cable ", "1", "11.95", "07/04/19 18:45", "9 Oak St, Austin, TX 73301"),
]
