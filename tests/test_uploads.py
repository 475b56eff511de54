import datetime as dt

from ledgerlake.operators.uploads import detect_role, file_headers, header_mapping, landed_rows, data_lines

FILES = "file_id long, entity_id long, file_name string, uploaded_at timestamp, uploaded_by string, content binary"


def _file(fid, name, text):
    return (fid, 1, name, dt.datetime(2025, 1, fid), "clerk", bytearray(text.encode("utf-8")))


def test_header_detection_mapping_and_landing(spark):
    # Made-up upload contents for the test.
    gl = ("Company: Example\r\nReport generated 2025-01-01\r\n\r\n"
          "Journal No,Posting Date,Ref,GL Code,Acct Name,Dr,Cr,Memo,Extra\r\n"
          '1,2025-01-02,JV-1, 1010 ,Bank,"1,200.00",,"Paid ""x""",z\r\n'
          "1,2025-01-02,JV-1,4000,Sales,,1200.00,Paid,\r\n"
          ",,,,,,,,\r\n"
          "TOTAL,,,,,1200.00,1200.00,,\r\n")
    bank = "Txn Date,Details,Amount,Closing Balance\n01/08/2025,FEE,-25.00,100.00\n"
    odd = "AccountNumber,account_number,ACCOUNT-NUMBER,Description\n1,2,3,4\n"
    other = "Name,Phone\nA,1\n"
    files = spark.createDataFrame([_file(1, "e1_gl_2025.csv", gl), _file(2, "bank statement.csv", bank),
                                   _file(3, "glossary.csv", odd), _file(4, "x.csv", other),
                                   _file(5, "empty.csv", "\r\n\r\n")], FILES)
    info = file_headers(files)
    got = {r.file_id: (r.header_line, r.recognised, r.detected_type, r.confidence) for r in info.collect()}
    assert got[1] == (4, 8, "general_ledger", 1.0)
    assert got[2][0] == 1 and got[2][2] == "bank_statement"
    assert got[5] == (None, 0, "other", 0.0)
    m = {(r.file_id, r.col_no): (r.canonical, r.is_duplicate) for r in header_mapping(info).collect()}
    assert m[(3, 1)] == ("account_code", False) and m[(3, 2)] == ("account_code", True)
    assert m[(3, 3)] == ("account_code", True) and m[(3, 4)] == ("narration", False)
    assert m[(1, 9)] == (None, False)
    landed = {(r.file_id, r.line_no): r for r in landed_rows(data_lines(info)).collect()}
    first = landed[(1, 5)]
    assert (first.account_code, first.debit, first.credit, first.narration) == ("1010", "1,200.00", None, 'Paid "x"')
    assert (1, 7) not in landed and (1, 8) in landed  # blank line dropped, TOTAL footer kept
    roles = {r.file_id: r.role for r in detect_role(files).collect()}
    assert roles == {1: "general_ledger", 2: "bank_statement", 3: None, 4: None, 5: None}
