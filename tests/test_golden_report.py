"""The two-date report on a hand-worked bank, in both modes."""

from decimal import Decimal

from vaultline.plans import report

from bank import golden

OPENING, CLOSING = "2023-12-31", "2024-06-30"


def rows(df):
    return [tuple(r) for r in df.collect()]


def dec(*xs):
    return tuple(Decimal(x) if isinstance(x, str) else x for x in xs)


def test_corrected_report(spark):
    got = rows(report.deposit_report(golden(spark), OPENING, CLOSING))
    expected = [
        (1, "I", "TIỀN GỬI KHÔNG KỲ HẠN") + dec("6400000.25", "100.00", "9730000.25", "100.00"),
        (2, "I", "I.1 Tiền gửi không kỳ hạn bằng VND") + dec("2500000.25", "39.06", "3000000.25", "30.83"),
        (3, "I", "I.2 Tiền gửi không kỳ hạn bằng ngoại tệ") + dec("3900000.00", "60.94", "6730000.00", "69.17"),
        (4, "II", "TIỀN GỬI CÓ KỲ HẠN") + dec("32000000.00", "100.00", "21250000.00", "100.00"),
        (5, "II", "II.1 Tiền gửi có kỳ hạn bằng VND") + dec("19000000.00", "59.38", "0.00", "0.00"),
        (6, "II", "II.2 Tiền gửi có kỳ hạn bằng ngoại tệ") + dec("13000000.00", "40.63", "21250000.00", "100.00"),
        (7, "III", "TIỀN GỬI CỦA CÁC TỔ CHỨC KINH TẾ") + dec("26500000.00", "100.00", "26100000.00", "100.00"),
        (8, "III", "III.1 Công ty TNHH") + dec("24000000.00", "90.57", "14500000.00", "55.56"),
        (9, "III", "III.2 Công ty cổ phần") + dec("2500000.00", "9.43", "11600000.00", "44.44"),
        (10, "III", "III.3 Hợp tác xã") + dec("0.00", "0.00", "0.00", "0.00"),
        (11, "IV", "TIỀN GỬI CỦA CÁC CÁ NHÂN") + dec("11900000.25", "100.00", "4880000.25", "100.00"),
    ]
    assert got == expected


def test_swapping_dates_swaps_columns(spark):
    t = golden(spark)
    a = rows(report.deposit_report(t, OPENING, CLOSING))
    b = rows(report.deposit_report(t, CLOSING, OPENING))
    assert [(r[0], r[1], r[2], r[5], r[6], r[3], r[4]) for r in a] == b
