"""CSV fixtures for a fictional office-supply shop, small enough to verify results by hand."""

FILES = {
    "customers 1.csv": "customer_id,customer_name,signup_date,country\n"
    + "".join(f"C{n:03},Cust {n},2025-12-{n:02},BR\n" for n in range(1, 13)),
    "products 1.csv": """\
product_id,product_name,category,list_price
PRD001,Monitor 24in,Monitores,890
PRD002,Mouse,Periféricos,140
PRD003,Keyboard,Periféricos,260
PRD004,Webcam,Periféricos,320
PRD005,USB-C Cable,Acessórios,60
PRD006,Gift Card,,100
PRD007,Laptop Stand,Acessórios,210
PRD008,Notepad,Escritório,45
""",
    "orders 1.csv": """\
order_id,customer_id,order_date,status,canceled_at
O1001,C001,2026-01-10,delivered,
O1002,C002,2026-01-20,delivered,
O1003,C003,2026-02-03,delivered,
O1004,C001,2026-02-15,delivered,
O1005,C009,2026-02-20,canceled,2026-02-21
O1006,C004,2026-03-02,delivered,
O1007,C005,2026-03-08,delivered,
O1008,C006,2026-03-15,delivered,
O1009,C002,2026-03-22,delivered,
O1010,C010,2026-03-28,canceled,2026-03-28
O1011,C007,2026-04-01,delivered,
O1012,C008,2026-04-07,delivered,
O1013,C003,2026-04-12,delivered,
O1014,C001,2026-04-20,delivered,
""",
    "order_items 1.csv": """\
order_item_id,order_id,product_id,quantity,unit_price
OI001,O1001,PRD003,1,260
OI002,O1001,PRD002,1,140
OI003,O1002,PRD007,1,210
OI004,O1003,PRD001,1,890
OI005,O1004,PRD006,1,100
OI006,O1004,PRD006,1,100
OI007,O1005,PRD004,1,320
OI008,O1006,PRD003,1,260
OI009,O1007,PRD008,2,45
OI010,O1007,PRD008,3,45
OI011,O1008,PRD001,1,890
OI012,O1008,PRD002,1,140
OI013,O1009,PRD005,2,60
OI014,O1010,PRD002,1,140
OI015,O1010,PRD005,1,60
OI016,O1011,PRD007,1,210
OI017,O1012,PRD004,1,320
OI018,O1013,PRD006,1,100
OI019,O1013,PRD008,7,45
OI020,O1014,PRD003,1,250
""",
    "payments 1.csv": """\
payment_id,order_id,payment_date,payment_method,payment_status,amount
PAY001,O1001,2026-01-10,pix,captured,400
PAY002,O1002,2026-01-20,credit_card,captured,210
PAY003,O1003,2026-02-03,credit_card,captured,890
PAY004,O1004,2026-02-15,credit_card,captured,200
PAY005,O1005,2026-02-20,pix,captured,320
PAY006,O1006,2026-03-02,pix,captured,260
PAY007,O1007,2026-03-08,boleto,captured,225
PAY008,O1008,2026-03-15,credit_card,captured,600
PAY009,O1008,2026-03-15,pix,captured,430
PAY010,O1009,2026-03-22,pix,captured,120
PAY011,O1009,2026-03-22,pix,captured,120
PAY012,O1010,2026-03-28,credit_card,failed,200
PAY013,O1011,2026-04-01,pix,captured,210
PAY014,O1012,2026-04-07,credit_card,authorized,320
PAY015,O1012,2026-04-07,credit_card,captured,320
PAY016,O1013,2026-04-12,pix,captured,415
PAY017,O1014,2026-04-20,pix,captured,250
""",
    "refunds 1.csv": """\
refund_id,order_id,refund_date,amount,reason
R001,O1004,2026-02-18,100,damaged
R002,O1006,2026-03-06,260,returned
R003,O1005,2026-02-21,320,canceled_order
R004,O1013,2026-04-15,45,damaged
""",
}
